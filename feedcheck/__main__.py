from feedcheck.cli import main

raise SystemExit(main())
