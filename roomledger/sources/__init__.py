"""Read the chain's tables and publish new versions of them."""
