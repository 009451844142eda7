"""Pure DataFrame transformations, independent of storage paths and the current time."""
