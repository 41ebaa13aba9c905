"""Analytics on logs, shop events, text documents and weather readings."""
