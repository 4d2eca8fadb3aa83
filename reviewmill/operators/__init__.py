"""DataFrame transformations and models, independent of where datasets and tables are stored."""
