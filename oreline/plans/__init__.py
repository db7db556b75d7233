"""Jobs that publish and maintain tables."""
