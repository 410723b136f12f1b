"""Market research reports on losses, finds and recoveries."""
