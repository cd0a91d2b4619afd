"""Graph algorithms for analysing the structure of the whole network."""
