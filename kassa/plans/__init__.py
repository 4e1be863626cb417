"""Jobs: each runs a whole piece of warehouse work against a folder of feeds."""
