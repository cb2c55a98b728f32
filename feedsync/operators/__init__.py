"""Set-based operators over the feeds, dictionary, version and change tables."""
