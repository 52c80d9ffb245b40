"""Statistical models of briefing outcomes."""
