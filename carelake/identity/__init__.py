"""Patient identity resolution: link records that belong to the same person."""
