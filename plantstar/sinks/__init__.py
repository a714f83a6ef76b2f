"""Writers of warehouse tables and exports."""
