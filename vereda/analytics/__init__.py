"""Analytics beyond the dashboard reports: migration corridors, place name matching, estimates and models."""
