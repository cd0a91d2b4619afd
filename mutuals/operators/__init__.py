"""DataFrame transformations: friend lists, candidates, ranking, scoring and reports."""
