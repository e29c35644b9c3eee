"""Analytics on investor purchases and the impact of the confirmation threshold."""
