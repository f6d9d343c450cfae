"""Station, flow and destination analyses. There is no station table, so everything is derived from the trips."""
