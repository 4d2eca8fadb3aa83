"""Spark pipelines to conform, load, score and analyse store listings and customer reviews from two providers."""
