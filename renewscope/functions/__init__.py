"""Column expressions shared by the jobs; all run inside whole-stage codegen."""
