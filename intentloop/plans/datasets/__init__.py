"""Building, versioning and locating training sets."""
