"""Column-level helpers: expressions that run inside whole-stage codegen."""
