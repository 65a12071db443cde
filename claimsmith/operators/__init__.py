"""DataFrame -> DataFrame operators the claims models are composed of."""
