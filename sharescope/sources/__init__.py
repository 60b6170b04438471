"""Reading the inventory snapshot and checking it before analysis."""
