"""The reporting job: extract the bank's tables, build the fraud datasets and publish them."""
