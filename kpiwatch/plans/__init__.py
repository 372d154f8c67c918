"""End-to-end plans: the daily report, the alert check and table maintenance."""
