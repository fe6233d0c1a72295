"""Models trained on audit results: score drivers, predictions and page clustering."""
