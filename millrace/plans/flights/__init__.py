"""Plans that process aircraft reports."""
