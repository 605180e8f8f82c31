"""Card transactions: fraud alerts."""
