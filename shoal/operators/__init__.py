"""DataFrame -> DataFrame operators of the bathymetry workflow."""
