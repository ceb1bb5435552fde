"""DataFrame transformations that implement the steps of the replenishment cycle."""
