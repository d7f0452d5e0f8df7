"""Data mining jobs: item co-occurrence, clickstream analysis and identity resolution."""
