"""Schema-agnostic DataFrame operators, independent of domain concepts such as students or titles."""
