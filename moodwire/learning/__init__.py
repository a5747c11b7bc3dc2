"""MLlib-based scorer using TF-IDF features and a random forest."""
