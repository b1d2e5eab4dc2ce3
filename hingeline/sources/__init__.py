"""Readers and writers for images, feature lines, models, result files and tables."""
