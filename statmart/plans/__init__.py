"""Jobs that build, check, publish and incrementally maintain the stored star schema."""
