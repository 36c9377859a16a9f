"""Updates to a loaded network, from a new release or from the route change feed."""
