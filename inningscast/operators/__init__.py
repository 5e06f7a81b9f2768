"""DataFrame transformations. They do not depend on file paths or train models."""
