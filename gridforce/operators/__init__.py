"""DataFrame -> DataFrame operators of the preparation and conversion stages."""
