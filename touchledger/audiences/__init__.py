"""Identity resolution, hashed audiences and reach estimation for buyers and visitors."""
