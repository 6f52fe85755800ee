"""Skew-resistant DataFrame operators that stay distributed when one hot key holds much of the data."""
