"""DataFrame -> DataFrame operators over survey records."""
