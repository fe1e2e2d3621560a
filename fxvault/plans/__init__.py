"""Jobs: the warehouse layout, vault loads and the named queries built on them."""
