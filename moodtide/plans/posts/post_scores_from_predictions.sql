SELECT * FROM ${checked_predictions}
