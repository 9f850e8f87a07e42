"""Parse FIX data dictionaries from XML, merge their layers and expose them as DataFrames."""
