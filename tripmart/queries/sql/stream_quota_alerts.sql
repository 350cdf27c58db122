SELECT * FROM $quota_alerts
