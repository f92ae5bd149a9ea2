"""Approximate metrics using mergeable sketches, where exact results would need a large shuffle."""
