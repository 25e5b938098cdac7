"""Column functions: pure ``Column -> Column`` expressions that stay inside
whole-stage code generation (no Python in the hot path)."""
