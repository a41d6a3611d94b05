"""Writers for catalog tables, views and batch merge targets."""
