"""Source table readers and storage for derived datasets."""
