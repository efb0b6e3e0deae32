"""Spark jobs that turn pet-adoption listings and their side files into
features, fitted reductions, cross-validated models and evaluation tables."""
