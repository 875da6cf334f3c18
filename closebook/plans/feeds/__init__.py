"""Raw venue balance feeds: normalised history, balances at a cut-off and stale feed detection."""
