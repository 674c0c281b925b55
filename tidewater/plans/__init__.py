"""Multi-step jobs built from the sources and operators."""
