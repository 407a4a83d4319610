"""Healthcare star schema: a claims fact table with patient, provider, procedure and facility dimensions."""
