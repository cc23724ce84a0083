"""Reports on company locations, economic activities, lifecycles and partners."""
