"""Preparation, training and evaluation of classifiers on Spark MLlib."""
