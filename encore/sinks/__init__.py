"""Writers: warehouse tables, serving tables, topics, archives and text exports."""
