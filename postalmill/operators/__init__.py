"""Generic, skew-resistant DataFrame operators with no address-specific logic."""
