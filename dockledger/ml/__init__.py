"""Models of supplier behaviour: late-shipment risk, segments, effects and forecasts."""
