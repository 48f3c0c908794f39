"""Reports on intensity, generation mixes and forecast errors."""
