"""Rules that detect known fraud patterns in each account's transaction sequence."""
