"""Reports and analyses over ratings, implemented as DataFrame transformations."""
