"""Models trained on ratings: rating prediction, recommendations and customer segmentation."""
