"""Models of sensor readings: calibration, fault detection, forecasting, levels and drift."""
