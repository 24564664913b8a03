"""Fitting, storing, applying and inspecting sales models."""
