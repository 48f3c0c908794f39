"""Reports on readings and generation mixes, after `gridmart.operators.readings` has reduced them to one row per key."""
