"""The batch jobs that build, load, check and maintain the star schema."""
