"""Patient privacy: consent withdrawals and the de-identified public edition of the registry."""
