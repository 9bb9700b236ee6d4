"""Ride and rider models, fitted on the cluster and applied as native column expressions."""
