import sys
from pathlib import Path

# The session fixture and helpers of the parent folder also serve these tests.
sys.path.insert(0, str(Path(__file__).parent.parent))
