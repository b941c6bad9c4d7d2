"""Standard reports. Each takes warehouse tables or a cube and returns a DataFrame."""
