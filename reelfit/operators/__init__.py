"""DataFrame transformations that do not depend on a fitted model."""
