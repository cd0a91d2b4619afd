"""Models trained on links, profiles and suggestion feedback."""
